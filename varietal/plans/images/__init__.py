"""Ten-class classification of small colour images: preprocessing, training and scoring."""

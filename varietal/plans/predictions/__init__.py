"""Learning curves and confusion matrices computed from the prediction logs of training runs."""

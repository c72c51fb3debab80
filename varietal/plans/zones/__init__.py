"""Graph analytics with taxi zones as vertices and trips as edges."""

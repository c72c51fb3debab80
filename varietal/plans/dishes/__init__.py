"""Predict from a dish's photo and ingredients whether it contains an allergen."""

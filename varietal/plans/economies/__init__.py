"""Analyze annual economic output: exponential trends, growth rates and deviations from trend."""

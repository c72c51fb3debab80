"""Readers, writers and shared-storage utilities for passing data between jobs."""

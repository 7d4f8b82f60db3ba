"""Tests for the corpus operators. All texts, names, numbers and keys in them are synthetic."""

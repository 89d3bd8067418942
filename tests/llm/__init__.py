"""Tests of the training-data operators. All texts, pages and labels built here are made up for the tests."""

"""Arrears analytics: performance against targets, trends, prediction and peer comparison."""

"""Prediction, segmentation and anomaly detection models for ticket and customer data."""

"""Prebuilt pipelines for airline ticket and shop customer data, composed from the operators."""

"""Predictive models trained on warehouse data: payment failures, churn, cancellations, prices and demand."""

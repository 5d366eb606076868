"""Models for customer segmentation, forecasting and missing-value imputation."""

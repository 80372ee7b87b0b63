"""Models built on the data mart: failure risk, churn, segmentation, fee imputation, forecasts and anomaly detection."""

"""ML models trained on the ledger: forecasts, risk scores, suggestions and segmentation."""

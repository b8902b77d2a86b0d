"""Models fitted on historical loads: volume forecasts, incident classification, check suggestions and row anomalies."""

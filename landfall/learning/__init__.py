"""Models for forecasting, imputation, segmentation and ranking."""

"""Models trained on sales data: segmentation, repeat purchases, recommendations and revenue forecasting."""

"""Models on warehouse data: entity resolution, clustering, label imputation, demand forecasting."""

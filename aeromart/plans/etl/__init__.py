"""ETL from raw sources to a star schema: staging, integration, dimensions and facts."""

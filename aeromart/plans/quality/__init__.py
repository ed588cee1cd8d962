"""Data quality audits of sources, ETL runs and the star schema. Issues are reported, never fixed."""

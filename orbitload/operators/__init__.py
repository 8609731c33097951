"""DataFrame -> DataFrame operators of the ingestion and its reports."""

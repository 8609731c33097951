"""Jobs: the loads that write staging and control tables, and the report jobs
that read a folder of landed, staging and control tables."""

"""DataFrame -> DataFrame report and change operators, all tenants at once."""

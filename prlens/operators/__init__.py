"""DataFrame -> DataFrame operators over the raw zone, staging and the marts."""

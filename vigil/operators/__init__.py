"""DataFrame -> DataFrame operators of the service-health model."""

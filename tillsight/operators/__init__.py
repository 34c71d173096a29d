"""DataFrame -> DataFrame operators of the customer analytics job."""

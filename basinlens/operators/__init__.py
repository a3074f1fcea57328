"""DataFrame -> DataFrame jobs over the domain tables."""

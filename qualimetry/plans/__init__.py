"""Jobs that build the reporting model and the reports over it."""

"""Customer features and labels, computed from invoice lines and site events as of an explicit time."""

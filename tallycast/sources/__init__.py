"""Raw input readers and the tables that jobs persist between runs."""

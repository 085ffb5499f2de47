"""Jobs that build and maintain the stored layers of a data lake."""

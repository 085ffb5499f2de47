"""Fleet-wide models trained on the per-minute health table and the maintenance history."""

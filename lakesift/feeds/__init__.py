"""Load, validate and aggregate the typed weather and crash feeds."""

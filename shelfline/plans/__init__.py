"""Jobs: the daily load's stages and the reports built on the cleaned data."""

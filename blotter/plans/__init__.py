"""The analyses, as lazy DataFrame plans over the input and enriched tables."""

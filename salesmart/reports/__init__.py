"""The four standard reports over the star schema."""

"""Analytics on the staging tables. Unlike the standard reports, these count every order once, regardless of status."""

"""Composable DataFrame transformations. Most accept ``by`` to run per segment in a single job."""

"""Device and app release health."""

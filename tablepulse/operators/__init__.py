"""DataFrame-to-DataFrame transformations that do not write tables or modify the session configuration."""

"""Business logic as DataFrame-to-DataFrame transformations. Plans do not publish any output."""

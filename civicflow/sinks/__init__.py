"""Writers, versioned stores and publishing."""

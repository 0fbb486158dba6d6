"""Writers that publish folders atomically."""

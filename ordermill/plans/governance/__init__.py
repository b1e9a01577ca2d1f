"""Jobs that publish and document the warehouse as a whole."""

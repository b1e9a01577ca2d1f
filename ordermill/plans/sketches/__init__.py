"""Jobs based on data sketches and sampling."""

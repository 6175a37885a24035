"""DataFrame utilities that keep tasks balanced under data skew."""

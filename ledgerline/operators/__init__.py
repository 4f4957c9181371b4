"""DataFrame-in, DataFrame-out transforms; they read and write nothing themselves."""

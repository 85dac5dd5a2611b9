"""DataFrame operators: decoding, windows, serving views and the replay model."""

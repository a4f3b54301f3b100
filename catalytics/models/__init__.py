"""Train and evaluate models that predict hits from audio features."""

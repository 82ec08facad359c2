"""DataFrame operators: baskets, level-wise mining, SON, support counting and summaries."""

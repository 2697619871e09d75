"""DataFrame-in, DataFrame-out building blocks: masks, aggregates, series, grids, fits."""

"""DataFrame -> DataFrame building blocks: pair weights, top-k with ties, exact weighted medians, keyed draws."""

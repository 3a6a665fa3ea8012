"""DataFrame transforms: cleaning, gold marts, reports, analyses and quality checks."""

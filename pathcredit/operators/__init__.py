"""DataFrame transformations for journeys, Markov chains, attribution, spend and data quality."""

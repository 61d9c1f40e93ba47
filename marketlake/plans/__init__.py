"""Reports: the nine reporting models and the further sales reports, each a DataFrame function."""

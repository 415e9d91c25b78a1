"""DataFrame-to-DataFrame operators of the valuation and its reports."""

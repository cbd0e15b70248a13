"""DataFrame -> DataFrame transformations. Most return a lazy plan that Catalyst
optimises together with whatever follows it; the few that fix an intermediate layout
with ``checkpoint()`` (ranks and quantiles over a range layout, offset gaps) or fit a
model (churn) run that step when called."""

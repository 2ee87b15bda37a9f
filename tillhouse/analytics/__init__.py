"""Business reports over the sales DataFrames defined in `tillhouse.plans.sales`."""

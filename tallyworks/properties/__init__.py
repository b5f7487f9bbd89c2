"""Property records: sales data cleaning and analysis of parcels, owners and prices."""

"""County outlines and choropleth map layers."""

"""The fact and change tables, and the reports and audits derived from them."""

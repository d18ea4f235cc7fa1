"""Data-quality checks, the policy that configures them and reports built from them."""

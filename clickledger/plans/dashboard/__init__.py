"""Dashboard views and panels, and the job that publishes them."""

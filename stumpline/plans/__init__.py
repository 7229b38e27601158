"""The jobs: staging, warehouse loads, analytics and data-quality reports."""

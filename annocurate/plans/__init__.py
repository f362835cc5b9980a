"""The jobs: each public function takes (spark, root) and returns a DataFrame; run_* functions write outputs."""

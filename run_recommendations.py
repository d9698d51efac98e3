"""Starts the recommendation job with ``spark-submit``; ``--help`` lists its options."""

from mallflow.run_recommendations import main

if __name__ == "__main__":
    main()

"""Models trained on the shop's historical data. Predictive models hold out the most recent weeks for evaluation."""

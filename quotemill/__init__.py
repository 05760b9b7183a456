"""Market-quote collection, price bars and price analytics on Apache Spark."""

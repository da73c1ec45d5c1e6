"""How tests write points: the schema of their rows and shorthand for topic lists."""

POINT_SCHEMA = "lat double, lng double, topics array<struct<keyword:string,weight:double>>"


def topics(*pairs):
    return [(k, float(w)) for k, w in pairs]

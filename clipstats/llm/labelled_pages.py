"""Small labelled web pages from which the main-text scorer learns its weights.

The pages are made up.  The element with the attribute ``data-main`` holds
the main text; elements inside it with ``data-not`` don't belong to it.
"""

PAGES = [
    """<html><head><title>On tides</title><script>x()</script></head><body><a href="#text">Skip to text</a>
    <header><a href="/">Coast News</a><p>News from the shore</p></header>
    <nav><ul><li><a href="/a">Home</a></li><li><a href="/b">Weather</a></li><li><a href="/c">Harbours</a></li></ul></nav>
    <article data-main><h1>On tides</h1><p>The sea rises <b>twice</b> a day.</p><p>Boats wait for it.</p>
    <div data-not class="ad">Buy new boots today. They never leak.</div><ul><li>high water</li><li>low water</li></ul>
    <p>Then it falls again.</p><div data-not class="comments"><h3>Two readers</h3><p>I liked this one very much.</p><p>So did I, thank you.</p></div>
    </article><aside><h3>More</h3><p>Ten best harbours</p></aside><footer><p>All rights reserved.</p></footer></body></html>""",
    """<html><body><div class="cookie-notice"><p>We use cookies. They help us count visits.</p><button>Accept</button></div>
    <div id="header"><ul class="menu"><li><a href="/">Start</a></li><li><a href="/r">Recipes</a></li></ul></div>
    <div class="ad"><p>Cheap flights now! Book before Sunday.</p></div><div><p>Order by noon</p></div>
    <div data-main class="content"><h2>Bread at home</h2><p>Mix flour and water.</p><blockquote>Patience makes the crust.</blockquote>
    <ol><li>Knead</li><li>Rest</li></ol><table><tr><td>Flour</td><td>500 g</td></tr></table><pre>bake 40 min</pre>
    <p>Eat it warm.</p></div><form class="newsletter"><label>Your mail</label><p>We write once a week.</p><button>Sign up</button></form>
    <div class="comments"><div class="comment"><p>My oven is too small for that.</p></div></div>
    <div id="footer"><p>Contact us</p></div></body></html>""",
    """<html><body><nav class="breadcrumb"><a href="/">Home</a><a href="/n">Notes</a></nav><div><a href="/in">Log in</a></div>
    <main data-main><h1>Snow</h1><h2>Why it is white</h2><p>Its grains scatter light.</p><p><em>All</em> colours mix.</p>
    <div data-not class="share"><a href="#">Share</a><a href="#">Print</a></div><p>Ice is clear.</p>
    <section><h3>Grains</h3><p>See <a href="/g">six arms</a>, <a href="/h">plates</a> and <a href="/i">needles</a>.</p>
    <h3>Melting</h3><p>Read <a href="/m">how it ends</a>.</p></section><aside data-not><p>Snow has a museum of its own.</p></aside></main>
    <div class="sidebar"><h3>Most read</h3><ul><li><a href="/x">A warm winter</a></li></ul></div>
    <div class="ad"><p>Skis for sale. Come and see.</p></div><footer><nav><a href="/imprint">Imprint</a></nav><p>Snow Notes</p></footer></body></html>""",
    """<html><body><ul><li><a href="/1">One</a></li><li><a href="/2">Two</a></li></ul><div role="alert">Office closed on Monday.</div>
    <article data-main class="story"><header><h1>A small town</h1><p>By the river, far from the road</p></header><p>It has one street.</p>
    <p>The street has <a href="/two">two shops</a> and a well.</p><figure><figcaption>The well</figcaption></figure>
    <form data-not><label>Search</label><p>Type a name.</p></form><div class="info"><p>The well is deep.</p></div><p>Nobody knows how deep.</p></article>
    <section class="related"><h2>Read next</h2><p>A large town has many streets.</p></section><p>Town | River | Road</p>
    <div class="ad"><p>Houses to let. Ask at the well.</p></div><footer><p>Town paper</p></footer></body></html>""",
    """<html><body class="has-sidebar"><div id="page" class="wrapper"><div class="header"><a href="/">Hill Post</a></div>
    <div>Free maps with every order</div><div data-main><h1>Paths</h1><p>Three paths lead up the hill.</p><p>The eastern one is steep.</p>
    <div class="box"><h4>Shoes</h4><p>Take strong ones.</p></div><p>The view is worth it.</p></div>
    <div class="sidebar"><p>Maps for sale. We send them home.</p></div><div class="comments"><p>The western path is closed since May.</p></div>
    <div><a href="/n">News</a> <a href="/w">Walks</a> <a href="/h">Huts</a></div></div></body></html>""",
    """<html><body><div><p>Open daily</p></div><h1 data-main>Clocks</h1><div data-main><p>A clock counts swings.</p><p>A long pendulum is slow.</p>
    <dl><dt>Second</dt><dd>one swing</dd></dl><p data-not class="ad">Our clocks are never late.</p><p>Short ones are fast.</p></div>
    <div class="footer"><p>Made with care in our own workshop.</p></div></body></html>""",
]
